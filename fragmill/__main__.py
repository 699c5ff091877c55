"""Entry point for `python -m fragmill` and for running the package as a spark-submit script."""

from fragmill.cli import main

if __name__ == "__main__":
    main()
