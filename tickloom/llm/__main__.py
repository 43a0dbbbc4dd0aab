"""Entry point for the corpus jobs, run with `python -m tickloom.llm` or spark-submit."""

from tickloom.cli import main
from tickloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="tickloom.llm")
