"""Run one corpus job by name: ``python -m tessera.llm <job> <data_dir> <output_dir>``."""

import sys

from tessera.__main__ import main

if __name__ == "__main__":
    sys.exit(main(modules=["tessera.llm.jobs"]))
