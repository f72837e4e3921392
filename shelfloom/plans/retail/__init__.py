"""Online retail analytics: refunds, payments, basket sizes and abandoned orders."""
