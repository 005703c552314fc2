"""Entry point for ``python -m sparkrisk`` and ``spark-submit``."""

from sparkrisk.cli import main

if __name__ == "__main__":
    main()
