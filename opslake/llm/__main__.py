"""Run one corpus query from the command line."""

from opslake.llm.cli import COMMANDS, run_command

if __name__ == "__main__":
    run_command(COMMANDS)
