"""Entry point for ``python -m shelfloom`` and for ``spark-submit``."""

from shelfloom.cli import main

if __name__ == "__main__":
    main()
