"""Entry point for ``python -m streamtally`` and ``spark-submit``."""

from streamtally.cli import main

if __name__ == "__main__":
    main()
