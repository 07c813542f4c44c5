from gaugehouse.cli import main

raise SystemExit(main())
