from tramlake.cli import main

main()
