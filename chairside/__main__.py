"""Entry point for `python -m chairside` and `spark-submit`."""

from chairside.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
