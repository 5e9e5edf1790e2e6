"""Entry point for ``python -m talkmart`` and ``spark-submit``."""

from talkmart.cli import main

if __name__ == "__main__":
    main()
