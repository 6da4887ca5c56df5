import sys

from shelfwise.cli.main import main

sys.exit(main())
