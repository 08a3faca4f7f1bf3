from tickgrove.cli import main

main()
