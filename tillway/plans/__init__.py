"""Query execution utilities: checkpoints, working directories, broadcasts, concurrent actions."""
