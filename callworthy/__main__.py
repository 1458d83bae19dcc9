from callworthy.cli import main

main()
