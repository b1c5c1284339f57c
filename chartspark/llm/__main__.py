"""Entry point for running the corpus jobs with ``python -m chartspark.llm``."""

from chartspark.cli import main
from chartspark.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
