"""Entry point for ``python -m runwatch`` and ``spark-submit``."""

from runwatch.cli import main

if __name__ == "__main__":
    main()
