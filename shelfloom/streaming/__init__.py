"""Tables updated incrementally from file streams or batch loads."""
