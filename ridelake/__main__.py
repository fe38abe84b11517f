from ridelake.cli import main

raise SystemExit(main())
