"""Entry point for ``python -m tarnflow`` and ``spark-submit``."""

from tarnflow.cli import main

if __name__ == "__main__":
    main()
