"""Entry point for `python -m courseline` and spark-submit."""

from courseline.cli import main

if __name__ == "__main__":
    main()
