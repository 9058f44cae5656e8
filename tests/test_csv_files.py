"""CSV files: what the writers wrote is what the readers read."""
from tarmac import jobs

ROWS = [('Old "North", Field', "https://site.example/a"), ('"', "b,"), (" spaced ", None), ("plain", "c\\d"), (",", '""')]


def test_board_files_keep_quoted_fields(spark, tmp_path):
    (tmp_path / "board.csv").write_text('9:05 AM,FJ1,"Kalo, ""old"" (KLO)",Air,A320,,Departed,d\n')
    (row,) = jobs.read_board_files(spark, str(tmp_path)).collect()
    assert row.destination == 'Kalo, "old" (KLO)' and row.board_date == "d"
