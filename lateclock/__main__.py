"""Entry point for `python -m lateclock` and for `spark-submit`."""

from lateclock.cli import main

if __name__ == "__main__":
    main()
