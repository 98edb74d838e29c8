"""Run a corpus job: ``python -m staycourse.llm <job> <data directory> [options]``."""

from staycourse.cli import main
from staycourse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
