"""CLI entry point for ``python -m subsight`` and ``spark-submit subsight/__main__.py``."""

from subsight.cli import main

if __name__ == "__main__":
    main()
