"""The margin jobs, each a composition of DataFrame operators."""
