"""Entry point for ``python -m numeraire.llm JOB --input FOLDER``."""

import sys

from numeraire.cli import build_parser, main
from numeraire.llm.queries import GROUPS

if __name__ == "__main__":
    sys.exit(
        main(
            parser=build_parser(
                GROUPS,
                "numeraire.llm",
                "Prepares text corpora for training language models.",
            )
        )
    )
