"""Entry point for `python -m hopledger` and `spark-submit`."""

from hopledger.cli import main

if __name__ == "__main__":
    main()
