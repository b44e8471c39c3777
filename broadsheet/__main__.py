"""Entry point for ``python -m broadsheet`` and for ``spark-submit``."""

from broadsheet.cli import main

if __name__ == "__main__":
    main()
