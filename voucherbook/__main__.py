"""CLI entry point for ``python -m voucherbook`` and ``spark-submit``."""

from voucherbook.cli import main

main()
