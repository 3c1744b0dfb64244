from siteledger.cli import main

main()
