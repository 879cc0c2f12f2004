from barsmith.llm import cli, queries

if __name__ == "__main__":
    cli.main(queries.REPORTS)
