"""CLI entry point for `python -m opsloom` and spark-submit."""

from opsloom.cli import main

if __name__ == "__main__":
    main()
