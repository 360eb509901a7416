"""Run a corpus query from the command line: ``python -m trowel.llm <query> <data_dir> [options]``."""

from trowel.__main__ import main
from trowel.llm import queries

if __name__ == "__main__":
    main(catalog=queries)
