from tallylake.cli import main

main()
