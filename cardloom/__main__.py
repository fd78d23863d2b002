"""Entry point for `python -m cardloom` and for `spark-submit`."""

from cardloom.cli import main

if __name__ == "__main__":
    main()
