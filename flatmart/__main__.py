"""Entry point for `python -m flatmart COMMAND` and `spark-submit`."""

from flatmart.cli import main

if __name__ == "__main__":
    main()
