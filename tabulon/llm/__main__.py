"""Command-line entry point for the corpus jobs: ``python -m tabulon.llm JOB name=value ...``."""

from tabulon.__main__ import main
from tabulon.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
