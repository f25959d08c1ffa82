"""CLI entry point for ``python -m kerbclock`` and ``spark-submit``."""

from kerbclock.cli import main

if __name__ == "__main__":
    main()
