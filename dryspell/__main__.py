"""CLI entry point for ``python -m dryspell`` and ``spark-submit``."""

from dryspell.cli import main

if __name__ == "__main__":
    main()
