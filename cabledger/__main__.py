from cabledger.cli import main

raise SystemExit(main())
