import os
from pathlib import Path

# Tasks import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")]).strip(os.pathsep)
