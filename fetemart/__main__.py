"""CLI entry point: ``python -m fetemart`` lists the jobs, and ``python -m fetemart JOB SOURCE_DIR`` runs one."""

import sys

from fetemart.cli import main

if __name__ == "__main__":
    main(sys.argv[1:])
