"""Run the CLI with ``python -m opslake`` or ``spark-submit``."""

from opslake.cli import main

if __name__ == "__main__":
    main()
