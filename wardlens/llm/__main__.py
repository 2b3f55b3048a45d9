from wardlens.cli import main
from wardlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
