"""Entry point for ``python -m modelyard.llm``, which exposes the corpus queries as subcommands."""

from modelyard.cli import discover_commands, main
from modelyard.llm import queries

main(available=discover_commands([queries], streams=[]))
