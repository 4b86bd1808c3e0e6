from stocklake.jobs import main

main()
