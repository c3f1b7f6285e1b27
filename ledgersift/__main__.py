from ledgersift.cli import main

main()
