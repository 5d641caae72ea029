"""The command line of the text reports: `python -m feedmill.llm <report> --data-dir ...`."""

import sys

from feedmill.cli import main
from feedmill.llm import reports

sys.exit(main(jobs={name: getattr(reports, name) for name in reports.__all__}))
