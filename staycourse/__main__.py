"""Entry point for ``python -m staycourse`` and ``spark-submit``."""

from staycourse.cli import main

if __name__ == "__main__":
    main()
