"""Run a corpus job from the command line: ``python -m scoreloom.llm <job> --data-dir <folder>``."""

from scoreloom.cli import main
from scoreloom.llm import jobs

OPTIONS = {
    "archive_dir": {"help": "an unused folder for the WARC files"},
    "ledger_dir": {"help": "the ledger of earlier scans, which this one extends"},
    "tokenizer_file": {
        "help": "a tokenizer in the JSON format of the tokenizers library"
    },
}

if __name__ == "__main__":
    raise SystemExit(main(modules=[jobs], options=OPTIONS))
