"""Entry point for `python -m ratingloom` and for `spark-submit`."""

from ratingloom.cli import main

if __name__ == "__main__":
    main()
