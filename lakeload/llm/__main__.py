"""CLI entry point for ``python -m lakeload.llm``."""

from lakeload.llm.cli import main

if __name__ == "__main__":
    main()
