"""CLI entry point for `python -m aneroid` and `spark-submit`."""

from aneroid.cli import main

if __name__ == "__main__":
    main()
