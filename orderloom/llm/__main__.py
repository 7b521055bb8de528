"""Entry point for the corpus tools; see `python -m orderloom.llm --help`."""

from orderloom.llm.cli import main

if __name__ == "__main__":
    main()
