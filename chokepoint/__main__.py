"""CLI entry point. Run with `python -m chokepoint`, or pass this file to spark-submit."""

from chokepoint.cli import main

if __name__ == "__main__":
    main()
