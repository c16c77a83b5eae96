"""CLI entry point for ``python -m barlake``."""

from barlake.cli import main

if __name__ == "__main__":
    main()
