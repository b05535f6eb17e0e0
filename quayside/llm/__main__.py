"""Command-line entry point for the corpus queries: ``python -m quayside.llm``."""

from quayside import llm
from quayside.cli import main

if __name__ == "__main__":
    main(packages=[llm])
