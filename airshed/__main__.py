from airshed.cli import main

raise SystemExit(main())
