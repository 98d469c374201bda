"""Run a training-data job: ``python -m offerloom.llm JOB --tables FOLDER``."""

from offerloom.cli import main
from offerloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
