SELECT ticker, date, bar_no AS point_no, close, ma_30 FROM daily WHERE listed
