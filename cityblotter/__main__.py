from cityblotter.jobs import main

main()
