SELECT mark FROM load_mark
