"""Run a corpus job from the command line."""

import sys

from fetemart.cli import main
from fetemart.llm.jobs import JOBS

if __name__ == "__main__":
    main(sys.argv[1:], {job.__name__: job for job in JOBS})
