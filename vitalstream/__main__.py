"""CLI entry point for ``python -m vitalstream`` and spark-submit."""

from vitalstream.cli.main import main

if __name__ == "__main__":
    main()
