"""CLI entry point for ``python -m guestlist`` and ``spark-submit``."""

from guestlist.cli import main

if __name__ == "__main__":
    main()
