import sys

from sirenway.cli import main

sys.exit(main())
