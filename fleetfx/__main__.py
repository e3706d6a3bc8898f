import sys

from fleetfx.cli import main

sys.exit(main())
