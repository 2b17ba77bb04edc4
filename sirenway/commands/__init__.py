"""Job entry points that take paths and settings. Each is also a subcommand of `python -m sirenway`."""
