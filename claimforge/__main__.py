"""Entry point for ``python -m claimforge`` and for ``spark-submit``."""

from claimforge.cli import main

if __name__ == "__main__":
    main()
