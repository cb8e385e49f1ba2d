"""The entry point for `python -m chaintill` and for `spark-submit`."""

from chaintill.cli import main

if __name__ == "__main__":
    main()
